from strainline.cli import main

main()
