"""Entry point for ``python -m outcomelens`` and ``spark-submit``."""

from outcomelens.cli import main

if __name__ == "__main__":
    main()
