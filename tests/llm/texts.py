"""Small made-up documents with odd rows, and plain versions of the word rules."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, kept string, n_words string"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows(seed: int = 1) -> list[tuple]:
    """Invented prose, exact and near copies, shared passages, and empty, null, tiny and very long texts.

    The last two columns carry names that operators use for their own results.
    """
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = prose(120), prose(30)
    texts = [prose(rng.randint(1, 150)) for _ in range(25)]
    texts += [base, base, base.upper(), f"  {base}\n"]
    for changes in (1, 2, 3, 4, 6, 9, 15):
        changed = base.split()
        for at in rng.sample(range(120), changes):
            changed[at] = rng.choice(words)
        texts.append(" ".join(changed))
    texts += [f"{prose(20)} {passage} {prose(20)}" for _ in range(4)]
    texts += ["", None, " \t\n", "one", "One", "two words", "É. «x» a\xa0b, it's <|endoftext|>. 日本、", "x" * 5000, prose(30_000)]
    made = [(k * 3, text, "en", "extra", "extra") for k, text in enumerate(texts)]
    return [*made, made[0], made[26], (None, base, None, None, None), (None, None, None, None, None)]


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = spaced((text or "").translate(FOLD))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
