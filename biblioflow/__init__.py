"""Bibliography analytics on Spark.

Classify conference papers into research areas by venue, store and correct
those labels, count papers by area and decade, rank and compare authors, and
measure co-authorship, all as DataFrame functions that Spark plans and runs.
"""
