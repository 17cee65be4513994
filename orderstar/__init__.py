"""orderstar: an order database turned into an analytics warehouse, as Spark jobs.

Extract snapshots (`orderstar.sources`), build the sales, purchasing and
payment stars (`orderstar.operators`, `orderstar.plans`), check and load them
into a warehouse (`orderstar.plans.jobs`), keep streams of orders and run
logs up to date (`orderstar.streaming`), and report on the current state.
"""
