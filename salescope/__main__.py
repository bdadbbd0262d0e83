from salescope.cli import main

main()
