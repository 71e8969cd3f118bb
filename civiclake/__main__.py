import sys

from civiclake.cli import main

sys.exit(main())
