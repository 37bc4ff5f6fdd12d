import sys

from reviewlens.cli import main

sys.exit(main())
