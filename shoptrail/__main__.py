import sys

from shoptrail.cli import main

sys.exit(main())
