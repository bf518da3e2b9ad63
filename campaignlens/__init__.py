"""campaignlens: Spark-native analytics for card-issuer marketing campaigns.

Raw extracts of customers, accounts, cards, merchants, transactions, campaigns and
campaign events are cleaned, deduplicated and typed (``plans.staging``), modelled
into dimensions, facts and a per-customer conversion mart (``plans.marts``),
checked for quality (``plans.quality``) and reported on (``plans.reports``).
Every step is a plain ``DataFrame -> DataFrame`` function, so Catalyst sees one
logical plan per job and can prune, push down and pick join strategies.
"""

__version__ = "0.1.0"
