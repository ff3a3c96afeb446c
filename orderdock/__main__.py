import sys

from orderdock.cli import main

sys.exit(main())
