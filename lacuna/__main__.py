"""Entry point for ``python -m lacuna`` and ``spark-submit``."""

from lacuna.cli import main

if __name__ == "__main__":
    main()
