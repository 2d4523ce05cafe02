"""carelake: Spark jobs for the operational data of residential care communities.

Monthly exports (residents, units, incidents, care-level changes, leases, shifts,
reviews, leads) are loaded as raw text (bronze), cleaned and validated with
quarantine sets (silver), modelled as a star schema (gold) and reported as
occupancy, move-out, resident-day, incident-rate, labor and funnel metrics that
can be sliced by region, community, care level and period and restricted per user.

Everything is a DataFrame transformation; I/O happens only in ``sources`` and the
jobs in ``plans``.
"""

__version__ = "0.1.0"
