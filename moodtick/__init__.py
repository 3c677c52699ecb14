"""moodtick: forum sentiment beside prediction-market prices, on Spark.

Landed forum searches and contract quotes become post messages and price
rows; posts are scored with a lexicon, staged, bucketed by hour and rolled up
into daily summaries, anomaly flags and an hour-by-hour view of sentiment
beside the market-implied expected outcome.  Every operator is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
