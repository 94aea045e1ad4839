"""Entry point for ``python -m starledger`` and ``spark-submit``."""

from starledger.cli import main

if __name__ == "__main__":
    main()
