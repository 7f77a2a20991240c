"""Entry point for ``python -m cohortforge`` and for ``spark-submit``."""

from cohortforge.cli import main

if __name__ == "__main__":
    main()
