import sys

from dxspark.cli import main

sys.exit(main())
