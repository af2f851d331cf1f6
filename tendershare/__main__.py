import sys

from tendershare.cli import main

sys.exit(main())
