from studytide.llm.cli import main

main()
