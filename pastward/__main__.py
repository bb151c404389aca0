"""CLI entry point for `python -m pastward` and `spark-submit`."""

from pastward.cli import main

if __name__ == "__main__":
    main()
