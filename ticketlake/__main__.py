import sys

from ticketlake.cli import main

sys.exit(main())
