"""Entry point for ``python -m shutterkeep`` and ``spark-submit``."""

from shutterkeep.cli import main

if __name__ == "__main__":
    main()
