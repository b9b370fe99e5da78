"""Entry point for ``python -m cartlake.llm QUERY FOLDER`` and application file for ``spark-submit``."""

from cartlake.llm.cli import main

main()
