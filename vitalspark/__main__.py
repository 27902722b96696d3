"""Entry point for ``python -m vitalspark`` and ``spark-submit``."""

from vitalspark.cli import main

if __name__ == "__main__":
    main()
