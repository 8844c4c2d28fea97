"""Entry point for ``python -m farehouse.llm`` and ``spark-submit``."""

from farehouse.llm.cli import main

if __name__ == "__main__":
    main()
