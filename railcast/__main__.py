"""Entry point for ``python -m railcast`` and ``spark-submit``."""

from railcast.cli import main

if __name__ == "__main__":
    main()
