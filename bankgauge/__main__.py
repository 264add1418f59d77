"""Entry point for ``python -m bankgauge`` and ``spark-submit``."""

from bankgauge.cli import main

if __name__ == "__main__":
    main()
