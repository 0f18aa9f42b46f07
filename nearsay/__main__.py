from nearsay.cli import main

main()
