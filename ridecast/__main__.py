from ridecast.cli import main

raise SystemExit(main())
