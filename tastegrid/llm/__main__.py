from tastegrid.cli import main
from tastegrid.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
