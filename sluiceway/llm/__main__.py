"""Run a corpus operator with ``python -m sluiceway.llm`` or ``spark-submit``."""

from sluiceway.llm.cli import main

if __name__ == "__main__":
    main()
