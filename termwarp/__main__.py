"""CLI entry point. Run ``python -m termwarp <job> ...`` or pass this file to ``spark-submit``."""

from termwarp.cli import main

if __name__ == "__main__":
    main()
