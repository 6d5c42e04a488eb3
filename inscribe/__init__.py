"""inscribe: an insurance data refinery built on Spark DataFrames.

Raw policy-admin feeds are landed as text (bronze), cleaned, fingerprinted,
masked and validated (silver), and joined into customer/policy tables with
data-quality alerts (gold).  Every step is a DataFrame transformation that
Catalyst plans, so the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
