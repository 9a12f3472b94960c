"""Entry point for ``python -m wildgrid`` and ``spark-submit``."""

from wildgrid.cli import main

if __name__ == "__main__":
    main()
