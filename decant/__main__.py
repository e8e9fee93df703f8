"""Entry point for ``python -m decant`` and ``spark-submit``."""

from decant.cli import main

if __name__ == "__main__":
    main()
