"""CLI entry point for `python -m wayline` and `spark-submit`."""

from wayline.cli import main

if __name__ == "__main__":
    main()
