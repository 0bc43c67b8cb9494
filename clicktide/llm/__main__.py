"""Entry point for ``python -m clicktide.llm`` and for ``spark-submit``."""

from clicktide.llm.cli import main

if __name__ == "__main__":
    main()
