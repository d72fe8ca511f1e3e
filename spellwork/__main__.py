"""Entry point for ``python -m spellwork``. This file can also be passed to spark-submit."""

from spellwork.cli import main

if __name__ == "__main__":
    main()
