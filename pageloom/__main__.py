"""Entry point for ``python -m pageloom`` and ``spark-submit``."""

from pageloom.cli import main

if __name__ == "__main__":
    main()
