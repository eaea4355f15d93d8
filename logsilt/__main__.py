import sys

from logsilt.cli import main

sys.exit(main())
