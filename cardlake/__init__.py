"""cardlake: merchant purchase analytics on Spark.

Raw card purchases and a merchant list go in; cleaned bronze and silver
layers, five gold analyses, report roll-ups, advice for new merchants,
data-quality checks and streaming views come out.  Every job is a
DataFrame transformation so that Catalyst plans it and the cluster runs it.
"""

__all__ = ["session"]
