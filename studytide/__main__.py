from studytide.cli import main

main()
