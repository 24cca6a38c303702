"""Entry point for `python -m quipuflow`."""

from quipuflow.cli import main

if __name__ == "__main__":
    main()
