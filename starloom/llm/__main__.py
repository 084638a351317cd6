import sys

from starloom.cli import main
from starloom.llm import jobs

sys.exit(main(modules=[jobs]))
