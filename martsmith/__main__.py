import sys

from martsmith.plans.cli import main

sys.exit(main())
