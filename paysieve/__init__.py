"""paysieve: explainable payment screening for money laundering on Spark.

The library lands raw payment files, types and cleans them, profiles their
quality, raises weekly alerts under two explainable rules (structuring: many
senders paying one account in fragments; smurfing: one sender paying one
account small amounts on several days), scores the rules against labels and
publishes report-ready summaries.  Every step is a lazy DataFrame
transformation, so Catalyst plans the whole chain and nothing passes through
the Spark driver.
"""

__version__ = "0.2.0"
