"""Entry point for ``python -m camtally.llm`` and for ``spark-submit``."""

from camtally.llm.cli import main

if __name__ == "__main__":
    main()
