"""Entry point for ``python -m sellthrough`` and ``spark-submit``."""

from sellthrough.cli import main

if __name__ == "__main__":
    main()
