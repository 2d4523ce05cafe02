"""Column rules on hand-written values, including the awkward ones."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from carelake.functions.parsing import canonical_care_level, parse_date, parse_number, resolve_hourly_rate
from carelake.functions.rates import fraction, pct_half_up
from carelake.functions.text import null_missing
from carelake.operators.cleanse import COMMUNITY_ID_PATTERN
from carelake.functions.parsing import is_valid_community


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_are_exact(spark):
    got = _one(spark, ["", "NA", "N/A", "n/a", "NULL", "None", "#N/A N/A", "-1.#QNAN", "na", " ", "N/A ", "x"],
               null_missing)
    assert got == [None] * 8 + ["na", " ", "N/A ", "x"]


def test_care_level_aliases_and_fallback(spark):
    got = _one(spark, [" Al\t", "MEMORY", "Respite", None, "independent living", "IL", " Memory Care ", "x y"],
               canonical_care_level)
    assert got == ["Assisted Living", "Memory Care", "respite", None, "Independent Living", "Independent Living",
                   "Memory Care", "x y"]


def test_dates_are_strict_iso_days(spark):
    got = _one(spark, ["2025-03-04", "03/04/2025", "2025-02-30", "2025-3-4", "2024-02-29", "2025-02-29", None],
               parse_date)
    assert [str(x) if x else None for x in got] == ["2025-03-04", None, None, None, "2024-02-29", None, None]


def test_dates_in_several_formats_take_the_first_that_fits(spark):
    texts = ["2025-02-03", "02/03/2025", "13/02/2025", "2/3/2025", "soon", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t", ["yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy"]).alias("d"))
    assert [r.d and r.d.isoformat() for r in rows.collect()] == ["2025-02-03", "2025-02-03", "2025-02-13", None, None, None]


def test_numbers_reject_currency_and_specials(spark):
    got = _one(spark, ["4", "4.5", "4512.00", "$4,512", "1,234", "TBD", "NaN", "Infinity", "-5", " 7 ", ".5", None],
               parse_number)
    assert got == [4.0, 4.5, 4512.0, None, None, None, None, None, -5.0, 7.0, 0.5, None]


def test_hourly_rate_numbers_then_role_dictionary(spark):
    rows = [
        ("17.5", "RN"), ("0", "RN"), ("NaN", "RN"), ("{'RN': 46}", "RN"), ("{'RN': '46'}", "RN"),
        ("{'RN': -4}", "RN"), ("{'LPN': 30}", "RN"), ("{'rn': 44}", "RN"), ("{'RN': None}", "RN"),
        ("{'Admin': 23, 'Admin': 24}", "Admin"), ("-3", "RN"), ("TBD", "RN"), (None, "RN"),
        ("{'Med Tech': 20, 'Admin': 24}", "Med Tech"),
    ]
    df = spark.createDataFrame(rows, "rate string, role string")
    got = [r[0] for r in df.select(resolve_hourly_rate("rate", "role")).collect()]
    assert got == [17.5, None, None, 46.0, 46.0, -4.0, None, None, None, 24.0, None, None, None, 20.0]


def test_community_pattern_is_a_whole_match(spark):
    values = ["C001", "C014", "C009", "C010", "C000", "C015", "c001", " C003", "C003 ", "C003\n", "C9001", "C099"]
    got = _one(spark, values, lambda c: is_valid_community(c, COMMUNITY_ID_PATTERN))
    assert got == [True, True, True, True, False, False, False, False, False, False, False, False]


def test_percent_rounds_halves_up_exactly(spark):
    pairs = [(n, d) for d in (1, 3, 7, 8, 16, 40, 65, 400, 20000) for n in range(0, 3 * d + 1, max(1, d // 50))]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(pct_half_up("n", "d")).collect()]
    want = [float((Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want
    zero = spark.createDataFrame([(5, 0)], "n long, d long").select(pct_half_up("n", "d")).collect()[0][0]
    assert zero is None
    assert spark.createDataFrame([(66, 65)], "n long, d long").select(pct_half_up("n", "d")).collect()[0][0] == 101.54


def test_fraction_is_blank_on_empty_counts(spark):
    df = spark.createDataFrame([(1, 2), (0, 5), (3, 0), (None, 2)], "n long, d long")
    assert [r[0] for r in df.select(fraction("n", "d")).collect()] == [0.5, None, None, None]
