"""wicketline: Spark jobs for live cricket score feeds.

Capture API and page responses into snapshots, flatten snapshots into seven tables,
load staged CSV into warehouse tables, and answer match, player and feed-health
questions, in batch and as Structured Streams.
"""

__version__ = "0.1.0"
