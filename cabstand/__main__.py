"""Entry point: run ``python -m cabstand <command>``, or pass this file to ``spark-submit``."""

from cabstand.cli import main

if __name__ == "__main__":
    main()
