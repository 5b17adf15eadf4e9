from starmart.cli import main

raise SystemExit(main())
