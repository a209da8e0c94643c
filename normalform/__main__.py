"""Entry point for `python -m normalform` and spark-submit."""

from normalform.cli import main

if __name__ == "__main__":
    main()
