import sys

from loanhouse.cli import main

sys.exit(main())
