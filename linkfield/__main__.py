import sys

from linkfield.cli import main

sys.exit(main())
