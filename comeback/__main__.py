"""Entry point for `python -m comeback` and for `spark-submit`."""

from comeback.cli import main

if __name__ == "__main__":
    main()
