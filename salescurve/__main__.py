"""Entry point for `python -m salescurve` and for `spark-submit`."""

from salescurve.cli import main

if __name__ == "__main__":
    main()
