from perilworks.cli import main

main()
