"""Run one corpus query on a directory of tables: ``python -m emenda.llm near_copies /data/corpus``."""

from emenda.llm.queries import QUERIES
from emenda.queries.__main__ import run_query_cli

if __name__ == "__main__":
    run_query_cli(
        {query.__name__: query for query in QUERIES}, "python -m emenda.llm", __doc__
    )
