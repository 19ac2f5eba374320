"""fathom: crawl documentation sites from captured HTTP exchanges and search them, as Spark jobs.

Ready-to-run jobs live in `fathom.jobs` (single steps), `fathom.plans.jobs` (crawl
rounds, replay, dumps) and `fathom.streaming.jobs` (streams); each takes a
SparkSession and the folder of crawl tables. The DataFrame operators they compose
are in `fathom.operators`.
"""
