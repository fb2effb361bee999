"""Customer-value and retention analytics on Spark.

From the raw order, line, payment and review tables of an online marketplace this
package profiles and cleans the data, builds one row of recency, frequency, spend and
tenure features per person, trains boosted-tree models of repeat purchase and
lifetime value, explains each repeat score with tree Shapley attributions, and ranks
valuable persons who are unlikely to buy again, with an outreach message for each.

Everything is a DataFrame transformation or an MLlib pipeline; importing the package
does no work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
