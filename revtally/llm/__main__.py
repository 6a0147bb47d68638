"""Entry point for ``python -m revtally.llm``."""

from revtally.llm.cli import main

if __name__ == "__main__":
    main()
