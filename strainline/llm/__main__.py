from strainline.llm.cli import main

main()
