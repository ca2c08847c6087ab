"""Entry point for ``python -m eventlens`` and spark-submit."""

from eventlens.cli import main

if __name__ == "__main__":
    main()
