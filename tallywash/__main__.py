"""Entry point for `python -m tallywash` and for spark-submit."""

from tallywash.cli import main

if __name__ == "__main__":
    main()
