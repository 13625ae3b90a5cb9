import sys

from procurelake.cli import console

sys.exit(console())
