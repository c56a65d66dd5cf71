"""coinflow: Spark jobs for Bitcoin transaction, block and exchange-rate feeds.

The library reads three raw message feeds (transactions, BTC/EUR rates and
mined blocks), decodes and validates their JSON messages, sets bad messages
aside, computes five-minute transaction statistics and euro valuations, and
formats the results as search-index actions.  Every job is a DataFrame plan,
so the same code runs on a laptop or on a large cluster; streaming variants
use Structured Streaming with checkpointed state.
"""

__version__ = "0.1.0"
