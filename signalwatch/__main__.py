"""Entry point for ``python -m signalwatch`` and for ``spark-submit``."""

from signalwatch.cli import main

if __name__ == "__main__":
    main()
