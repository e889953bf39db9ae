"""Entry point for ``python -m musterbook``, also usable as the spark-submit application file."""

from musterbook.cli import main

if __name__ == "__main__":
    main()
