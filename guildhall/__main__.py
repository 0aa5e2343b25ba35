"""Entry point for ``python -m guildhall`` and for ``spark-submit``."""

from guildhall.cli import main

if __name__ == "__main__":
    main()
