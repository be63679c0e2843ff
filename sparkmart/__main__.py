"""Entry point for `python -m sparkmart` and for spark-submit."""

from sparkmart.cli import main

if __name__ == "__main__":
    main()
